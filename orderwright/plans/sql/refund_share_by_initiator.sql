-- Share of all orders per failed-delivery or return initiator.
SELECT Refund_status, count(*) AS number,
       count(*) / (SELECT count(*) FROM clean_orders)::DOUBLE AS share
FROM clean_orders GROUP BY Refund_status
