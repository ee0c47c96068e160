-- uses: reservation_decisions
SELECT * FROM reservation_decisions WHERE outcome IN ('RESERVED', 'CANCELLED')
