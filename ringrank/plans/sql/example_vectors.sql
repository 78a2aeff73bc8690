-- For each row of `examples` (features and a model_name), that model's input vector.
SELECT e.*, [
           CASE
               WHEN list_contains([$numeric_feature_names], name)
                   THEN [$numeric_features][list_position([$numeric_feature_names], name)]::DOUBLE
               ELSE (name = 'is_lead_source_roll_up_' || lead_source_roll_up)::DOUBLE
           END
           FOR name IN m.inputs
       ] AS features
FROM examples e
JOIN ($model_inputs) m USING (model_name)
