-- uses: reservation_decisions, rejection_sentences
SELECT d.*, format(sentence, coalesce(to_json(user_name)::VARCHAR, 'null'),
    coalesce(to_json(request_model)::VARCHAR, 'null'), coalesce(to_json(renter_name)::VARCHAR, 'null')) AS message
FROM reservation_decisions d JOIN rejection_sentences USING (outcome)
