-- For each complete row of `vectors` (features and a model_name), its five-decimal score.
-- A row reaches a leaf if it takes every turn on the path from the root to that leaf.
WITH RECURSIVE
complete AS MATERIALIZED (
    SELECT *, row_number() OVER () AS vector_id
    FROM vectors
    WHERE list_count(features) = len(features)
),
tree_nodes AS MATERIALIZED (
    SELECT model_name, node.*, list_position(inputs, node.feature) AS slot
    FROM (SELECT model_name, inputs, unnest(nodes) AS node FROM ($model_inputs))
),
paths AS (
    SELECT model_name, tree_id, node_id,
           []::STRUCT(slot INT, threshold DOUBLE, goes_left BOOLEAN)[] AS turns
    FROM tree_nodes
    WHERE node_id = 0
    UNION ALL
    SELECT model_name, tree_id, if(goes_left, left_id, right_id),
           list_append(turns, {'slot': slot, 'threshold': threshold, 'goes_left': goes_left})
    FROM (
        SELECT *, unnest([true, false]) AS goes_left
        FROM paths JOIN tree_nodes USING (model_name, tree_id, node_id)
        WHERE feature IS NOT NULL
    )
),
leaves AS MATERIALIZED (
    SELECT model_name, turns, leaf_value
    FROM paths JOIN tree_nodes USING (model_name, tree_id, node_id)
    WHERE feature IS NULL
),
margins AS (
    SELECT vector_id, sum(leaf_value) FILTER (
               false NOT IN [(features[t.slot] <= t.threshold) = t.goes_left FOR t IN turns]
           ) AS reached
    FROM complete JOIN leaves USING (model_name)
    GROUP BY vector_id
)
SELECT complete.* EXCLUDE (vector_id),
       round_even(1 / (1 + exp(-(intercept + reached))) * 1e5, 0) / 1e5 AS score_final
FROM complete JOIN margins USING (vector_id) JOIN score_models USING (model_name)
