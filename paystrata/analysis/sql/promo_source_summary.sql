-- uses: merchant_promo_source
SELECT
    promo_source,
    count(*) AS n_merchants,
    sum(n_transactions)::BIGINT AS n_transactions,
    sum(n_discounted) / sum(n_transactions) AS discount_rate,
    platform_discount_rate,
    count(*) / sum(count(*)) OVER () AS share_of_merchants
FROM merchant_promo_source
GROUP BY promo_source, platform_discount_rate
