-- For each row of `examples` (features and a model_name) that has all inputs, its score.
WITH vectors AS ($example_vectors)
SELECT * FROM ($vector_scores)
