SELECT * FROM (VALUES
    ('NOT_RESERVED', 'User {0} tried to cancel reservation of not reserved car {1}'),
    ('ALREADY_YOURS', 'User {0} already reserved this car {1}'),
    ('HELD_BY_OTHER', 'User {0} tried to reserve car {1} already reserved by another user {2}'),
    ('CANCEL_BY_OTHER', 'User {0} tried to cancel car {1} reservation already reserved by another user {2}')
) AS sentences(outcome, sentence)
