-- Each stored model with its inputs, ordered by name.
SELECT *, list_sort([d FOR d IN dimensions IF d NOT IN ('contact_id', 'date_contact')]) AS inputs
FROM score_models
