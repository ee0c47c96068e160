-- uses: decoded_records, rejection_sentences
WITH pieces AS (
    SELECT *, regexp_extract(
        field['message'],
        replace('^User (@)([a-z ]+? )(@)(?:([a-z ]+? )(@))?$', '@',
            'null|"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'),
        ['u', 'first_words', 'm', 'second_words', 'r']) AS piece
    FROM decoded_records
    WHERE feed = 'exception'
)
SELECT seq, car_key, logged_at, coalesce(s.outcome, 'UNPARSED') AS outcome,
    CASE WHEN s.outcome IS NOT NULL THEN piece.u ->> '$' END AS user_name,
    CASE WHEN s.outcome IS NOT NULL THEN piece.m ->> '$' END AS request_model,
    CASE WHEN s.outcome IS NOT NULL THEN nullif(piece.r, '') ->> '$' END AS renter_name,
    date_time
FROM pieces
LEFT JOIN rejection_sentences s
    ON s.sentence = 'User {0}' || piece.first_words || '{1}' || coalesce(nullif(piece.second_words, '') || '{2}', '')
