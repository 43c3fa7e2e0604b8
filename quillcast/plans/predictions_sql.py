"""DuckDB reference SQL for the ``predictions`` queries that use no network layers."""

LATEST_COMPLETE_TENSORS = """
    SELECT tensor, step, dims, len(weights) AS n_weights, weights[1] AS first_weight, weights[-1] AS last_weight,
           sqrt(list_dot_product(weights::DOUBLE[], weights::DOUBLE[])) AS l2_norm
    FROM model_weights
    WHERE step = (SELECT step FROM model_weights GROUP BY step HAVING count(DISTINCT tensor) = 34
                  ORDER BY step DESC LIMIT 1)
"""
