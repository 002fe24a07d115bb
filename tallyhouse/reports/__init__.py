"""Business, finance, product and customer reports over the star schema."""
