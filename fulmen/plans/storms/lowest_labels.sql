-- Each node's lowest connected node. Needs nodes(node) and edges(a, b) in both directions; defines labels.
labels(node, label) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT b, min(changed.label)
    FROM labels changed JOIN edges ON a = changed.node JOIN recurring.labels known ON known.node = b
    WHERE changed.label < known.label
    GROUP BY b
)
