-- The feeds as cleaning leaves them, in DuckDB's SQL. Every other statement builds on these.
WITH
required_fields AS (
    SELECT 'orders' AS kind,
           ['order_id', 'product_id', 'category', 'supplier', 'warehouse', 'quantity', 'unit_price',
            'discount', 'order_date', 'promised_delivery_days', 'actual_delivery_days', 'status',
            'contact_email'] AS required
    UNION ALL
    SELECT 'inventory',
           ['product_id', 'category', 'stock_on_hand', 'reorder_level', 'unit_cost',
            'last_restocked']
),
dropped_lines AS (
    SELECT line_id, file_name, is_header,
           CASE WHEN regexp_full_match(line, '(,("([^"]|"")*"|[^",]*))+') THEN [
               IF(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
               FOR cell IN regexp_extract_all(line, ',("(?:[^"]|"")*"|[^",]*)', 1)
           ] END AS cells
    FROM (
        SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
               ',' || IF(is_header AND line_text[1] = chr(65279), line_text[2:], line_text) AS line
        FROM csv_lines WHERE line_text != ''
    )
),
dropped_files AS (
    SELECT file_name, kind, coalesce(cells, []) AS header,
           list_sort([name FOR name IN required IF NOT list_contains(coalesce(cells, []), name)])
               AS missing
    FROM (SELECT DISTINCT file_name, IF(file_name LIKE 'inventory%', 'inventory', 'orders') AS kind
          FROM csv_lines)
    JOIN required_fields USING (kind)
    LEFT JOIN (FROM dropped_lines WHERE is_header) USING (file_name)
),
dropped_rows AS (
    SELECT line_id, file_name, kind, cells IS NULL OR len(cells) > len(header) AS is_bad_line,
           map(required, [cells[list_position(header, name)] FOR name IN required]) AS field
    FROM dropped_lines JOIN dropped_files USING (file_name) JOIN required_fields USING (kind)
    WHERE NOT is_header
),
-- The rows of all feeds side by side, so that the rules for reading a field are stated once.
raw_rows AS NOT MATERIALIZED (
    SELECT 'raw_orders' AS feed, * FROM raw_orders
    UNION ALL BY NAME SELECT DISTINCT 'order_changes' AS feed, * FROM order_changes
    UNION ALL BY NAME SELECT 'raw_inventory' AS feed, * FROM raw_inventory
    UNION ALL BY NAME SELECT DISTINCT 'inventory_snapshots' AS feed, * FROM inventory_snapshots
    UNION ALL BY NAME
    SELECT 'dropped_' || kind AS feed, line_id AS row_id, file_name AS source_file,
           field['order_id'] AS order_id, field['product_id'] AS product_id,
           field['category'] AS category, field['supplier'] AS supplier,
           field['warehouse'] AS warehouse, field['quantity'] AS quantity,
           field['unit_price'] AS unit_price, field['discount'] AS discount,
           field['order_date'] AS order_date,
           field['promised_delivery_days'] AS promised_delivery_days,
           field['actual_delivery_days'] AS actual_delivery_days, field['status'] AS status,
           field['contact_email'] AS contact_email, field['stock_on_hand'] AS stock_on_hand,
           field['reorder_level'] AS reorder_level, field['unit_cost'] AS unit_cost,
           field['last_restocked'] AS last_restocked
    FROM dropped_rows WHERE NOT is_bad_line
),
given_rows AS NOT MATERIALIZED (
    SELECT feed, row_id, source_file, received_at, change_id, op, changed_at, snapshot_date,
           list_filter(
               [COLUMNS(* EXCLUDE (feed, row_id, source_file, received_at, change_id, op,
                                   changed_at, snapshot_date))],
               lambda text: text NOT IN (
                   '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None',
                   '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
           )[1] AS 'raw_\0'
    FROM raw_rows
),
typed_rows AS NOT MATERIALIZED (
    SELECT *,
           COLUMNS('raw_(order_id|product_id|category|supplier|warehouse|contact_email)') AS '\1',
           nullif(nullif(TRY_CAST(regexp_extract(
               COLUMNS('raw_(quantity|unit_price|discount|unit_cost)'),
               '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$') AS DOUBLE),
               'inf'::DOUBLE), '-inf'::DOUBLE) AS '\1',
           TRY_CAST(regexp_extract(
               COLUMNS('raw_(.*_delivery_days|stock_on_hand|reorder_level)'),
               '^ *([+-]?[0-9]{1,9})(\.0*)? *$', 1) AS INT) AS '\1',
           TRY_CAST(regexp_extract(
               COLUMNS('raw_(order_date|last_restocked)'),
               '^[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2}$') AS DATE) AS '\1',
           CASE WHEN raw_status IS NOT NULL THEN coalesce(array_to_string([
               upper(piece[1]) || lower(piece[2:])
               FOR piece IN regexp_extract_all(
                   regexp_replace(raw_status, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
                   '\pL+|\PL')
           ], ''), '') END AS status
    FROM given_rows
),
derived_rows AS NOT MATERIALIZED (
    SELECT * REPLACE (coalesce(discount, 0) AS discount,
                      coalesce(contact_email, 'unknown@client.com') AS contact_email),
           round_even(quantity * unit_price * (1 - coalesce(discount, 0)) * 100, 0) AS cents,
           cents / 100 AS revenue,
           actual_delivery_days - promised_delivery_days AS delivery_variance,
           IF(delivery_variance > 0, 1, 0) AS is_late,
           1 - is_late AS on_time_flag,
           year(order_date)::INT AS order_year,
           month(order_date)::INT AS order_month,
           quarter(order_date)::INT AS order_quarter,
           strftime(order_date, '%b') AS order_month_name,
           coalesce(strftime(order_date, '%Y-%m'), 'NaT') AS order_yearmonth,
           IF(stock_on_hand < reorder_level, 1, 0) AS below_reorder,
           round_even(stock_on_hand * unit_cost * 100, 0) AS value_cents,
           value_cents / 100 AS inventory_value,
           quantity IS NOT NULL AND unit_price IS NOT NULL AS is_usable,
           list_count([raw_order_date, raw_promised_delivery_days, raw_actual_delivery_days,
                       raw_stock_on_hand, raw_reorder_level, raw_unit_cost, raw_last_restocked])
               > list_count([order_date, last_restocked])
               + list_count([promised_delivery_days, actual_delivery_days, stock_on_hand,
                             reorder_level, unit_cost]) AS is_fatal
    FROM typed_rows
),
file_verdicts AS (
    SELECT file_name, kind, len(header)::INT AS column_count,
           (SELECT count(*) FROM dropped_rows r WHERE r.file_name = f.file_name) AS data_rows,
           coalesce(array_to_string(missing, ','), '') AS missing_columns,
           (SELECT count(*) FROM dropped_rows r WHERE r.file_name = f.file_name AND is_bad_line)
               AS bad_lines,
           (SELECT count(*) FROM derived_rows
            WHERE feed LIKE 'dropped%' AND source_file = f.file_name AND is_fatal) AS bad_value_rows
    FROM dropped_files f
),
accepted_files AS (
    SELECT file_name FROM file_verdicts
    WHERE missing_columns = '' AND bad_lines = 0 AND bad_value_rows = 0
),
order_rows AS (FROM derived_rows WHERE feed = 'raw_orders'),
change_rows AS (FROM derived_rows WHERE feed = 'order_changes'),
inventory_rows AS (FROM derived_rows WHERE feed = 'raw_inventory'),
kept_orders AS (
    SELECT *, avg(quantity) OVER () AS mean_quantity, stddev_samp(quantity) OVER () AS std_quantity,
           IF(quantity > mean_quantity + 3 * std_quantity AND std_quantity > 0, 1, 0)
               AS is_quantity_outlier
    FROM (FROM order_rows WHERE is_usable QUALIFY row_id = min(row_id) OVER (PARTITION BY order_id))
),
current_orders AS (
    FROM (
        FROM kept_orders
        UNION ALL BY NAME FROM change_rows WHERE op = 'D' OR is_usable
    )
    WHERE order_id IS NOT NULL
    QUALIFY op IS DISTINCT FROM 'D' AND row_number() OVER (
        PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),
stock_records AS (
    FROM inventory_rows WHERE product_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY product_id)
),
snapshots AS (
    FROM derived_rows WHERE feed = 'inventory_snapshots' AND product_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY product_id, snapshot_date)
)
