SELECT id AS contact_id,
       if(message IS NULL, NULL, coalesce(answers[1], '')) AS how_soon,
       if(message IS NULL, NULL, coalesce(answers[2], '')) AS grade_level,
       if(message IS NULL, NULL, coalesce(answers[3], '')) AS who_needs_tutor
FROM (
    SELECT *, [
               string_split(string_split(message, label)[2], ' |')[1]
               FOR label IN ['How Soon: ', 'Grade Level: ', 'Who Needs Tutor: ']
           ] AS answers
    FROM contacts
)
