-- Each `node` of the table `nodes` with the smallest node that it reaches through the symmetric table `links`.
WITH RECURSIVE reached(node, component) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT other, component FROM reached JOIN links USING (node) WHERE component < other
)
SELECT node, min(component) AS component FROM reached GROUP BY node
