-- uses: rank_tests
SELECT n1, n2, u_statistic, p_value, (p_value < 0.05) IS TRUE AS significant FROM rank_tests WHERE test = 'frequency'
