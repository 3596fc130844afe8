"""Business analyses of retention, merchants, categories, devices, payment methods, ratings, loyalty and promos."""
