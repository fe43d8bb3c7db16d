WITH lists AS (
    SELECT l_orderkey, list(l_linenumber::BIGINT ORDER BY l_linenumber, l_partkey, l_suppkey) AS n,
           list(l_partkey ORDER BY l_linenumber, l_partkey, l_suppkey) AS p,
           list(l_suppkey ORDER BY l_linenumber, l_partkey, l_suppkey) AS s
    FROM lineitem WHERE l_linenumber IS NOT NULL AND l_partkey IS NOT NULL AND l_suppkey IS NOT NULL
    GROUP BY 1
)
SELECT l_orderkey, flatten(list_transform(p, lambda v, i: [v, s[i]])) AS interleaved,
       list_filter(p || s, lambda v: v % 2 = 0) AS even_values,
       list_filter(p, lambda v, i: len(p) - i IN (1, 2)) AS before_last,
       list_transform(n, lambda v: v * v) AS squares,
       list_transform(list_filter(n, lambda v: v >= 0), lambda v: v * floor(sqrt(v))::BIGINT) AS root_products,
       list_filter(s, lambda v, i: list_position(s, v) = i) AS distinct_suppliers,
       list_sort(p, 'DESC') AS parts_descending, generate_series(1, len(p), 2) AS odd_positions
FROM lists
