SELECT l_orderkey, l_linenumber, l_extendedprice,
       IF(l_linestatus IS NULL, NULL, l.l_returnflag) AS l_returnflag,
       IF(l.l_returnflag IS NULL, NULL, l_linestatus) AS l_linestatus,
       l_shipdate::DATE AS l_shipdate,
       IF(l_suppkey IS NULL, NULL, l.l_partkey) AS l_partkey,
       IF(l.l_partkey IS NULL, NULL, l.l_suppkey) AS l_suppkey,
       l.l_suppkey::VARCHAR AS supplier_code
FROM lineitem l
