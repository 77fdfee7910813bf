-- with: storms, floods
SELECT e.name, coalesce((SELECT sum(loss) FROM storms s WHERE s.day BETWEEN e.start_day AND e.end_day), 0.0) AS storm,
       coalesce((SELECT sum(loss) FROM floods f WHERE f.day BETWEEN e.start_day AND e.end_day), 0.0) AS flood
FROM loss_events e
