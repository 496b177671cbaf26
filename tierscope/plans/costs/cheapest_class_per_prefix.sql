SELECT prefix, prefix_level,
       min(dollars) FILTER (class_order = 1) AS standard_dollars,
       first(storage_class ORDER BY dollars, class_order) AS best_class,
       min(dollars) AS best_dollars,
       first(storage_class ORDER BY dollars, class_order) FILTER (class_order <= 3) AS online_class,
       min(dollars) FILTER (class_order <= 3) AS online_dollars
FROM prefix_class_costs
GROUP BY prefix, prefix_level
HAVING standard_dollars >= 10
