-- uses: model_inputs
PIVOT model_inputs
ON feature IN (
    'recency_days', 'active_months', 'n_valid_purchases', 'avg_net_amount', 'cv_net_amount', 'category_entropy',
    'merchant_diversity', 'merchant_repeat_ratio', 'discount_tx_share', 'credit_card_share', 'failure_rate',
    'refund_rate', 'weekend_share', 'lebaran_lift', 'loyalty_member')
USING first(imputed)
GROUP BY user_id
