-- Orders per cancellation reason, all statuses.
SELECT Cancellation_reason, count(*) AS number FROM clean_orders GROUP BY Cancellation_reason
