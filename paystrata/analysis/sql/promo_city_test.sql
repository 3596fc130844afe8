-- uses: chi_square_tests
SELECT n, n_groups AS n_cities, chi2, dof, p_value, cramers_v, p_value < 0.05 AS significant
FROM chi_square_tests
WHERE test = 'promo'
