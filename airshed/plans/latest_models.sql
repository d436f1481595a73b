-- Per city and model name, the registry row trained last; of equal times the last registered.
SELECT * FROM model_registry
QUALIFY row_number() OVER (PARTITION BY city, model_name ORDER BY trained_at DESC, registry_id DESC) = 1
