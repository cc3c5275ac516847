-- Orders per failed-delivery or return initiator.
SELECT Refund_status, count(*) AS number FROM clean_orders GROUP BY Refund_status
