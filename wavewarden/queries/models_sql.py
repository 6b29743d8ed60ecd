"""DuckDB SQL equivalent of the `models` query that does not run the neural network."""

VALIDATE_MODEL_BUNDLES_SQL = """
WITH layers AS (
    SELECT *, unnest(['encoder', 'decoder']) AS side
    FROM (SELECT *, unnest(range(n_layers)) AS depth FROM model_configs)),
expected AS (
    SELECT run_id, side || '.' || tensor || '_l' || depth AS tensor_name,
           CASE WHEN tensor LIKE 'bias%' THEN [4 * hidden_size]
                WHEN tensor_name = 'encoder.weight_ih_l0' THEN [4 * hidden_size, n_features]
                ELSE [4 * hidden_size, hidden_size] END AS due
    FROM (SELECT *, unnest(['weight_ih', 'weight_hh', 'bias_ih', 'bias_hh']) AS tensor FROM layers)
    UNION ALL SELECT run_id, 'output_layer.weight', [n_features, hidden_size] FROM model_configs
    UNION ALL SELECT run_id, 'output_layer.bias', [n_features] FROM model_configs)
SELECT run_id, sum(list_product(due))::BIGINT AS n_parameters,
       (count(*) FILTER (shape IS NULL))::INT AS n_missing,
       (count(*) FILTER (due IS NULL))::INT AS n_unexpected,
       (count(*) FILTER (shape != due OR len(weights) != list_product(due)
                         OR len([w FOR w IN weights IF isfinite(w)]) != list_product(due)))::INT
           AS n_malformed,
       n_missing + n_unexpected + n_malformed = 0 AS loadable
FROM expected FULL JOIN model_weights USING (run_id, tensor_name)
GROUP BY run_id HAVING count(due) > 0"""
