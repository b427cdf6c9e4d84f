-- The lines of the requests for 15 January 2024.
-- uses: backfill_sync
SELECT * FROM backfill_sync WHERE business_date = DATE '2024-01-15'
