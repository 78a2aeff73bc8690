-- uses: contact_dimensions
SELECT contact_id, subject,
       coalesce(subject IN ($test_prep_subjects), false)::INT AS is_test_prep,
       coalesce(subject = '', false)::INT AS is_subject_na
FROM contact_dimensions
