SELECT group_id, objectid, feature_order FROM (
  SELECT p.group_id, e.objectid, e.feature_order,
    bool_or(((e.x2 - e.x1) * (p.latitude - e.y1) - (e.y2 - e.y1) * (p.longitude - e.x1)) = 0
            AND p.longitude BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND p.latitude BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
    sum(CASE WHEN (e.y1 <= p.latitude AND e.y2 > p.latitude
                   AND ((e.x2 - e.x1) * (p.latitude - e.y1) - (e.y2 - e.y1) * (p.longitude - e.x1)) > 0)
               OR (e.y2 <= p.latitude AND e.y1 > p.latitude
                   AND ((e.x2 - e.x1) * (p.latitude - e.y1) - (e.y2 - e.y1) * (p.longitude - e.x1)) < 0)
             THEN 1 ELSE 0 END) AS crossings
  FROM points p
  JOIN (SELECT objectid, feature_order, min(least(x1, x2)) AS bx0, max(greatest(x1, x2)) AS bx1,
               min(least(y1, y2)) AS by0, max(greatest(y1, y2)) AS by1
        FROM buffer_edges GROUP BY objectid, feature_order) b
    ON p.longitude BETWEEN b.bx0 AND b.bx1 AND p.latitude BETWEEN b.by0 AND b.by1
  JOIN buffer_edges e ON e.objectid = b.objectid AND e.feature_order = b.feature_order
  GROUP BY p.group_id, e.objectid, e.feature_order
) WHERE on_edge OR crossings % 2 = 1
