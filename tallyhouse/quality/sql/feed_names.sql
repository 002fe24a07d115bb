SELECT unnest(['ecommerce_data', 'online_retail']) AS source_dataset
