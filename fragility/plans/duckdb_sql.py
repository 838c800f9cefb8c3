"""Independent DuckDB statements of what the timetable jobs return.

Each constant is a complete query over views named like the input tables. It
is written directly from the job definitions (brute-force window functions,
no deduplication tricks, no grid cells) and serves as a cross-check of the
Spark plans in tests.
"""

# Stops covered by a region's multipolygon: crossing-number test per ring,
# boundary inclusive, hole interiors excluded. Brute force over all edges.
STOP_REGIONS_CTE = """
polys AS (
  SELECT region_id, geom, generate_subscripts(geom, 1) AS pi FROM admin_areas
), rings AS (
  SELECT region_id, pi, geom[pi] AS poly, generate_subscripts(geom[pi], 1) AS ri FROM polys
), ring_pts AS (
  SELECT region_id, pi, ri, poly[ri] AS ring, generate_subscripts(poly[ri], 1) AS ei FROM rings
), edges AS (
  SELECT region_id, pi, ri,
         ring[ei] AS a,
         ring[CASE WHEN ei = len(ring) THEN 1 ELSE ei + 1 END] AS b
  FROM ring_pts
), pts AS (
  SELECT DISTINCT mode, stop_id, stop_lon AS x, stop_lat AS y
  FROM transit_stops WHERE stop_lon IS NOT NULL AND stop_lat IS NOT NULL
), ring_tests AS (
  SELECT p.mode, p.stop_id, p.x, p.y, e.region_id, e.pi, e.ri,
         bool_or((b.lon - a.lon) * (p.y - a.lat) - (b.lat - a.lat) * (p.x - a.lon) = 0
                 AND p.x BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon)
                 AND p.y BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)) AS on_edge,
         sum(CASE WHEN (a.lat > p.y) <> (b.lat > p.y)
                   AND p.x < (b.lon - a.lon) * (p.y - a.lat) / (b.lat - a.lat) + a.lon
              THEN 1 ELSE 0 END) % 2 = 1 AS inside
  FROM pts p CROSS JOIN edges e
  GROUP BY ALL
), poly_tests AS (
  SELECT region_id, mode, stop_id, pi,
         bool_or(ri = 1 AND (on_edge OR inside)) AS in_outer,
         bool_or(ri > 1 AND inside AND NOT on_edge) AS in_hole
  FROM ring_tests GROUP BY ALL
), stop_regions AS (
  SELECT DISTINCT region_id, mode, stop_id FROM poly_tests WHERE in_outer AND NOT in_hole
)"""

STOP_REGION_ASSIGNMENT_SQL = "WITH " + STOP_REGIONS_CTE + """
SELECT region_id, mode, stop_id FROM stop_regions
"""

# Calls with valid clock text at in-region stops, with route and service.
CALLS_CTE = STOP_REGIONS_CTE + """,
calls AS (
  SELECT s.region_id, st.mode, t.route_id, t.service_id, st.stop_id,
         TRY_CAST(split_part(st.arrival_time, ':', 1) AS BIGINT) * 3600
       + TRY_CAST(split_part(st.arrival_time, ':', 2) AS BIGINT) * 60
       + TRY_CAST(split_part(st.arrival_time, ':', 3) AS BIGINT) AS sec
  FROM stop_times st
  JOIN transit_trips t ON t.mode = st.mode AND t.trip_id = st.trip_id
  JOIN stop_regions s ON s.mode = st.mode AND s.stop_id = st.stop_id
  WHERE regexp_full_match(st.arrival_time, '[0-9]+:[0-9]{2}:[0-9]{2}')
), wcalls AS (
  SELECT *, 'AM' AS "window" FROM calls WHERE sec % 86400 >= 25200 AND sec % 86400 < 36000
  UNION ALL
  SELECT *, 'PM' AS "window" FROM calls WHERE sec % 86400 >= 57600 AND sec % 86400 < 68400
)"""

ROUTE_HEADWAY_MEDIANS_SQL = "WITH " + CALLS_CTE + """,
g AS (
  SELECT region_id, "window", mode, route_id,
         sec - lag(sec) OVER (PARTITION BY region_id, "window", mode, route_id, stop_id ORDER BY sec) AS gap
  FROM wcalls
)
SELECT region_id, "window", mode, route_id,
       quantile_cont(gap, 0.5)::DOUBLE AS med_sec, count(*)::BIGINT AS n_gaps
FROM g WHERE gap > 0 AND gap <= 3600
GROUP BY ALL
"""

# Services running on each date of a list (the list is spliced in by the caller
# as a VALUES list named days(d)).
SERVICE_DAYS_TEMPLATE = """
days AS (SELECT CAST(d AS DATE) AS d FROM (VALUES {values}) v(d)),
sched AS (
  SELECT c.mode, c.service_id, days.d
  FROM service_calendar c JOIN days
    ON days.d BETWEEN try_strptime(c.start_date, '%Y%m%d')::DATE AND try_strptime(c.end_date, '%Y%m%d')::DATE
  WHERE CASE dayofweek(days.d)
          WHEN 0 THEN c.sunday WHEN 1 THEN c.monday WHEN 2 THEN c.tuesday WHEN 3 THEN c.wednesday
          WHEN 4 THEN c.thursday WHEN 5 THEN c.friday ELSE c.saturday END = 1
), added AS (
  SELECT cd.mode, cd.service_id, days.d FROM calendar_dates cd JOIN days
    ON cd.date = strftime(days.d, '%Y%m%d') WHERE cd.exception_type = 1
), removed AS (
  SELECT cd.mode, cd.service_id, days.d FROM calendar_dates cd JOIN days
    ON cd.date = strftime(days.d, '%Y%m%d') WHERE cd.exception_type = 2
), service_days AS (
  SELECT * FROM (SELECT * FROM sched UNION SELECT * FROM added)
  EXCEPT SELECT * FROM removed
)"""

TYPICAL_DATES_VALUES = "('2024-11-19'), ('2024-11-20'), ('2024-11-21'), ('2024-11-26'), ('2024-11-27'), ('2024-11-28')"

SERVICE_DAYS_2024_SQL = "WITH " + SERVICE_DAYS_TEMPLATE.format(
    values="('2024-01-01')"
).replace(
    "days AS (SELECT CAST(d AS DATE) AS d FROM (VALUES ('2024-01-01')) v(d))",
    "days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS d)",
) + """
SELECT mode, service_id, d, CAST(dayofweek(d) AS INTEGER) AS dow FROM service_days
"""

DAILY_ROUTE_HEADWAY_MEDIANS_SQL = "WITH " + CALLS_CTE + "," + SERVICE_DAYS_TEMPLATE.format(
    values=TYPICAL_DATES_VALUES
) + """,
dcalls AS (
  SELECT w.*, sd.d FROM wcalls w JOIN service_days sd ON sd.mode = w.mode AND sd.service_id = w.service_id
), g AS (
  SELECT region_id, "window", d, mode, route_id,
         sec - lag(sec) OVER (PARTITION BY region_id, "window", d, mode, route_id, stop_id ORDER BY sec) AS gap
  FROM dcalls
)
SELECT region_id, "window", d, mode, route_id,
       quantile_cont(gap, 0.5)::DOUBLE AS med_sec, count(*)::BIGINT AS n_gaps
FROM g WHERE gap > 0 AND gap <= 3600
GROUP BY ALL
"""

NETWORK_HEADWAY_INDICATOR_SQL = "WITH rm AS (" + ROUTE_HEADWAY_MEDIANS_SQL + """),
per_region AS (
  SELECT region_id, quantile_cont(med_sec, 0.5) / 60.0 AS value_raw, count(*) AS routes
  FROM rm WHERE "window" = 'AM' GROUP BY region_id
)
SELECT a.region_id, 'T3_SCHED_MEDIAN_HEADWAY_MIN' AS indicator_code,
       DATE '2024-01-01' AS time_start, DATE '2024-12-31' AS time_end,
       p.value_raw, CASE WHEN p.value_raw IS NULL THEN NULL ELSE least(p.value_raw / 30.0, 1.0) END AS value_norm,
       coalesce(p.routes, 0)::BIGINT AS routes
FROM admin_areas a LEFT JOIN per_region p USING (region_id)
"""

CLOCK_TEXT_AUDIT_SQL = """
SELECT mode, cls AS class, count(*)::BIGINT AS calls FROM (
  SELECT mode,
    CASE WHEN arrival_time IS NULL THEN 'null'
         WHEN NOT regexp_full_match(arrival_time, '[0-9]+:[0-9]{2}:[0-9]{2}') THEN 'invalid'
         WHEN TRY_CAST(split_part(arrival_time, ':', 1) AS BIGINT) < 24 THEN 'same_day'
         ELSE 'next_day' END AS cls
  FROM stop_times)
GROUP BY ALL
"""

# Half-up rounding to 2 decimals on an exact decimal, as Spark's round does on doubles.
ROUND2 = "CAST(round(CAST({x} AS DECIMAL(28, 10)), 2) AS DOUBLE)"

MODE_HEADWAY_MEDIANS_SQL = "WITH rm AS (" + ROUTE_HEADWAY_MEDIANS_SQL + """)
SELECT region_id, "window", mode, count(*)::BIGINT AS routes,
       """ + ROUND2.format(x="quantile_cont(med_sec, 0.5) / 60.0") + """ AS median_minutes
FROM rm GROUP BY ALL
"""


def _daily_sql(values: str) -> str:
    return "WITH " + CALLS_CTE + "," + SERVICE_DAYS_TEMPLATE.format(values=values) + """,
dcalls AS (
  SELECT w.*, sd.d FROM wcalls w JOIN service_days sd ON sd.mode = w.mode AND sd.service_id = w.service_id
), g AS (
  SELECT region_id, "window", d, mode, route_id,
         sec - lag(sec) OVER (PARTITION BY region_id, "window", d, mode, route_id, stop_id ORDER BY sec) AS gap
  FROM dcalls
)
SELECT region_id, "window", d, mode, route_id, quantile_cont(gap, 0.5)::DOUBLE AS med_sec
FROM g WHERE gap > 0 AND gap <= 3600
GROUP BY ALL
"""


WEEKDAY_HEADWAY_INDICATOR_SQL = "WITH dm AS (" + _daily_sql("('2024-11-20')") + """),
per_region AS (
  SELECT region_id, quantile_cont(med_sec, 0.5) / 60.0 AS value_raw, count(*) AS routes
  FROM dm WHERE "window" = 'AM' GROUP BY region_id
)
SELECT a.region_id, 'T3W_SCHED_MEDIAN_HEADWAY_MIN' AS indicator_code,
       DATE '2024-01-01' AS time_start, DATE '2024-12-31' AS time_end,
       p.value_raw, CASE WHEN p.value_raw IS NULL THEN NULL ELSE least(p.value_raw / 30.0, 1.0) END AS value_norm,
       coalesce(p.routes, 0)::BIGINT AS routes
FROM admin_areas a LEFT JOIN per_region p USING (region_id)
"""

TYPICAL_WEEKDAY_HEADWAY_INDICATOR_SQL = "WITH dm AS (" + _daily_sql(TYPICAL_DATES_VALUES) + """),
per_day AS (
  SELECT region_id, d, quantile_cont(med_sec, 0.5) AS day_med FROM dm WHERE "window" = 'AM' GROUP BY ALL
), per_region AS (
  SELECT region_id, quantile_cont(day_med, 0.5) / 60.0 AS value_raw, count(*) AS days_used
  FROM per_day GROUP BY region_id
)
SELECT a.region_id, 'T3W_MULTI_SCHED_MEDIAN_HEADWAY_MIN' AS indicator_code,
       DATE '2024-01-01' AS time_start, DATE '2024-12-31' AS time_end,
       p.value_raw, CASE WHEN p.value_raw IS NULL THEN NULL ELSE least(p.value_raw / 30.0, 1.0) END AS value_norm,
       coalesce(p.days_used, 0)::INTEGER AS days_used
FROM admin_areas a LEFT JOIN per_region p USING (region_id)
"""

DAILY_HEADWAY_BREAKDOWN_SQL = "WITH dm AS (" + _daily_sql(TYPICAL_DATES_VALUES) + """)
SELECT region_id, d AS day, count(*)::BIGINT AS routes_with_median,
       """ + ROUND2.format(x="quantile_cont(med_sec, 0.5) / 60.0") + """ AS day_median_min
FROM dm WHERE "window" = 'AM' GROUP BY region_id, d
"""

DAILY_HEADWAY_PERCENTILES_SQL = "WITH dm AS (" + _daily_sql(TYPICAL_DATES_VALUES) + """)
SELECT region_id, d AS day, count(*)::BIGINT AS routes,
       """ + ROUND2.format(x="quantile_cont(med_sec, 0.25) / 60.0") + """ AS p25_min,
       """ + ROUND2.format(x="quantile_cont(med_sec, 0.5) / 60.0") + """ AS p50_min,
       """ + ROUND2.format(x="quantile_cont(med_sec, 0.75) / 60.0") + """ AS p75_min
FROM dm WHERE "window" = 'AM' GROUP BY region_id, d
"""

STOP_HEADWAY_MEDIANS_SQL = "WITH " + CALLS_CTE + "," + SERVICE_DAYS_TEMPLATE.format(values="('2024-11-20')") + """,
dcalls AS (
  SELECT w.* FROM wcalls w JOIN service_days sd ON sd.mode = w.mode AND sd.service_id = w.service_id
  WHERE w."window" = 'AM'
), g AS (
  SELECT region_id, mode, stop_id,
         sec - lag(sec) OVER (PARTITION BY region_id, mode, stop_id ORDER BY sec) AS gap
  FROM dcalls
)
SELECT region_id, mode, stop_id, quantile_cont(gap, 0.5) / 60.0 AS med_min, count(*)::BIGINT AS n_gaps
FROM g WHERE gap > 0 AND gap <= 3600
GROUP BY ALL
"""

REGION_EXTENT_SQL = """
WITH v AS (SELECT region_id, unnest(flatten(flatten(geom))) AS p FROM admin_areas)
SELECT region_id, max(p.lat) + 0.1 AS north, min(p.lon) - 0.1 AS west,
       min(p.lat) - 0.1 AS south, max(p.lon) + 0.1 AS east
FROM v GROUP BY region_id
"""

# NaN readings are recognised by their text: DuckDB's Parquet statistics leave NaN out, so numeric
# tests such as isnan(t2m) are folded to false on these files.
DAILY_CELL_MAX_SQL = """
SELECT latitude, longitude, CAST(ts AS DATE) AS day, max(t2m) - 273.15 AS tmax_c, count(*)::INTEGER AS hours
FROM t2m_hourly WHERE t2m IS NOT NULL AND lower(CAST(t2m AS VARCHAR)) <> 'nan' GROUP BY ALL
"""

DAILY_AREA_HEAT_STATS_SQL = "WITH ext AS (" + REGION_EXTENT_SQL + "), cm AS (" + DAILY_CELL_MAX_SQL + """)
SELECT e.region_id, cm.day, count(*)::BIGINT AS cells, avg(cm.tmax_c) AS area_mean_c, max(cm.tmax_c) AS area_max_c
FROM ext e JOIN cm ON cm.latitude BETWEEN e.south AND e.north AND cm.longitude BETWEEN e.west AND e.east
GROUP BY ALL
"""

HEAT_EVENT_IMPACTS_SQL = "WITH ext AS (" + REGION_EXTENT_SQL + "), cm AS (" + DAILY_CELL_MAX_SQL + """),
ev AS (
  SELECT DISTINCT event_code, region_id, time_start, time_end FROM hazard_windows WHERE hazard = 'heatwave'
), area AS (
  SELECT ev.event_code, ev.region_id, cm.day, avg(cm.tmax_c) AS am, max(cm.tmax_c) AS ax
  FROM ev JOIN ext USING (region_id)
  JOIN cm ON cm.day BETWEEN ev.time_start AND ev.time_end
         AND cm.latitude BETWEEN ext.south AND ext.north AND cm.longitude BETWEEN ext.west AND ext.east
  GROUP BY ALL
), m AS (
  SELECT event_code, region_id,
         avg(am) AS tmax_mean_c, max(am) AS tmax_max_c,
         count_if(am >= 33)::DOUBLE AS days_tmax_mean_ge_33c, count_if(am >= 35)::DOUBLE AS days_tmax_mean_ge_35c,
         max(ax) AS tmax_area_max_c,
         count_if(ax >= 37)::DOUBLE AS days_tmax_area_max_ge_37c, count_if(ax >= 40)::DOUBLE AS days_tmax_area_max_ge_40c
  FROM area GROUP BY ALL
)
SELECT event_code, region_id, metric, value FROM m
UNPIVOT (value FOR metric IN (tmax_mean_c, tmax_max_c, days_tmax_mean_ge_33c, days_tmax_mean_ge_35c,
                              tmax_area_max_c, days_tmax_area_max_ge_37c, days_tmax_area_max_ge_40c))
"""

_OCT_NOV_TUE_THU = (
    "days AS (SELECT CAST(g AS DATE) AS d FROM unnest(generate_series(DATE '2024-10-01', DATE '2024-11-30', "
    "INTERVAL 1 DAY)) t(g) WHERE dayofweek(CAST(g AS DATE)) IN (2, 3, 4))"
)

CANDIDATE_SERVICE_DAYS_SQL = "WITH " + SERVICE_DAYS_TEMPLATE.format(values="('2024-01-01')").replace(
    "days AS (SELECT CAST(d AS DATE) AS d FROM (VALUES ('2024-01-01')) v(d))", _OCT_NOV_TUE_THU
) + """,
sc AS (SELECT d, mode, count(DISTINCT service_id) AS n FROM sched GROUP BY ALL),
ad AS (SELECT d, mode, count(DISTINCT service_id) AS n FROM added GROUP BY ALL),
rm AS (SELECT d, mode, count(DISTINCT service_id) AS n FROM removed GROUP BY ALL),
act AS (SELECT d, count(*) AS n FROM service_days GROUP BY d),
per_mode AS (
  SELECT days.d, m.mode,
         coalesce(sc.n, 0) + coalesce(ad.n, 0) - coalesce(rm.n, 0) AS n
  FROM days CROSS JOIN (VALUES ('bus'), ('fixed')) m(mode)
  LEFT JOIN sc ON sc.d = days.d AND sc.mode = m.mode
  LEFT JOIN ad ON ad.d = days.d AND ad.mode = m.mode
  LEFT JOIN rm ON rm.d = days.d AND rm.mode = m.mode
)
SELECT p.d, CAST(dayofweek(p.d) AS INTEGER) AS dow,
       sum(CASE WHEN p.mode = 'bus' THEN p.n ELSE 0 END)::BIGINT AS bus_services,
       sum(CASE WHEN p.mode = 'fixed' THEN p.n ELSE 0 END)::BIGINT AS fixed_services,
       sum(p.n)::BIGINT AS total_services,
       coalesce(any_value(act.n), 0)::BIGINT AS active_services
FROM per_mode p LEFT JOIN act ON act.d = p.d
GROUP BY p.d
"""

BEST_SERVICE_DAYS_SQL = "WITH c AS (" + CANDIDATE_SERVICE_DAYS_SQL + """)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_services DESC, bus_services DESC, fixed_services DESC, d) AS INTEGER)
           AS rank, d, dow, bus_services, fixed_services, total_services
  FROM c
) WHERE rank <= 12
"""

PICK_SERVICE_DAY_SQL = """
WITH parsed AS (
  SELECT try_strptime(start_date, '%Y%m%d')::DATE AS s, try_strptime(end_date, '%Y%m%d')::DATE AS e
  FROM service_calendar WHERE mode = 'bus'
), span AS (
  SELECT greatest(min(s), DATE '2024-01-01') AS lo, least(max(e), DATE '2024-12-31') AS hi
  FROM parsed WHERE s IS NOT NULL AND e IS NOT NULL
), cand AS (
  SELECT CAST(g AS DATE) AS d FROM span, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) t(g) WHERE lo <= hi
)
SELECT max(d) AS d FROM cand
WHERE dayofweek(d) = 2
  AND strftime(d, '%Y%m%d') IN (SELECT date FROM calendar_dates WHERE mode = 'fixed' AND exception_type = 1)
HAVING max(d) IS NOT NULL
"""

_LABELS = """
  coalesce(r.route_short_name, '') AS route_short_name, coalesce(r.route_long_name, '') AS route_long_name"""

ROUTE_MEDIAN_REPORT_SQL = "WITH rm AS (" + ROUTE_HEADWAY_MEDIANS_SQL + """)
SELECT rm.region_id, rm."window", rm.mode, rm.route_id,""" + _LABELS + """,
       """ + ROUND2.format(x="rm.med_sec / 60.0") + """ AS med_minutes
FROM rm LEFT JOIN transit_routes r ON r.mode = rm.mode AND r.route_id = rm.route_id
"""

TYPICAL_ROUTE_MEDIAN_REPORT_SQL = "WITH dm AS (" + _daily_sql(TYPICAL_DATES_VALUES) + """),
tm AS (
  SELECT region_id, "window", mode, route_id, count(*)::INTEGER AS days,
         """ + ROUND2.format(x="quantile_cont(med_sec, 0.5) / 60.0") + """ AS med_minutes
  FROM dm GROUP BY ALL
)
SELECT tm.region_id, tm."window", tm.mode, tm.route_id,""" + _LABELS + """, tm.days, tm.med_minutes
FROM tm LEFT JOIN transit_routes r ON r.mode = tm.mode AND r.route_id = tm.route_id
"""

ROUTE_DELTA_COMPARISON_SQL = "WITH base AS (" + ROUTE_MEDIAN_REPORT_SQL + "), other AS (" + \
    TYPICAL_ROUTE_MEDIAN_REPORT_SQL + """)
SELECT b.region_id, b."window", b.mode, b.route_id, b.route_short_name, b.route_long_name,
       b.med_minutes AS med_T3, o.med_minutes AS med_T3W_MULTI, o.med_minutes - b.med_minutes AS delta_min
FROM base b JOIN other o USING (region_id, "window", mode, route_id)
"""

ROUTE_DELTA_SUMMARY_SQL = "WITH d AS (" + ROUTE_DELTA_COMPARISON_SQL + """)
SELECT region_id, "window", count(*)::BIGINT AS n_routes, avg(delta_min) AS delta_min_mean,
       quantile_cont(delta_min, 0.5) AS delta_min_median, quantile_cont(delta_min, 0.25) AS p25,
       quantile_cont(delta_min, 0.75) AS p75, min(delta_min) AS min, max(delta_min) AS max
FROM d GROUP BY ALL
"""

ROUTE_DELTA_TOP_CHANGES_SQL = "WITH d AS (" + ROUTE_DELTA_COMPARISON_SQL + """),
ranked AS (
  SELECT *, 'increase' AS direction,
         row_number() OVER (PARTITION BY region_id, "window" ORDER BY delta_min DESC, mode, route_id) AS rank
  FROM d
  UNION ALL
  SELECT *, 'decrease' AS direction,
         row_number() OVER (PARTITION BY region_id, "window" ORDER BY delta_min ASC, mode, route_id) AS rank
  FROM d
)
SELECT region_id, "window", direction, rank::INTEGER AS rank, mode, route_id, route_short_name, route_long_name,
       med_T3, med_T3W_MULTI, delta_min
FROM ranked WHERE rank <= 30
"""

ROUTE_MEDIAN_HISTOGRAM_SQL = "WITH v AS (" + ROUTE_MEDIAN_REPORT_SQL + """),
st AS (
  SELECT region_id, "window",
         CASE WHEN min(med_minutes) = max(med_minutes) THEN min(med_minutes) - 0.5 ELSE min(med_minutes) END AS lo,
         CASE WHEN min(med_minutes) = max(med_minutes) THEN max(med_minutes) + 0.5 ELSE max(med_minutes) END AS hi
  FROM v GROUP BY ALL
), sw AS (SELECT *, (hi - lo) / 30 AS w FROM st),
counts AS (
  SELECT v.region_id, v."window", least(CAST(floor((v.med_minutes - sw.lo) / sw.w) AS INTEGER) + 1, 30) AS bin,
         count(*) AS routes
  FROM v JOIN sw USING (region_id, "window") GROUP BY ALL
)
SELECT sw.region_id, sw."window", b.bin::INTEGER AS bin, sw.lo + (b.bin - 1) * sw.w AS lower,
       sw.lo + b.bin * sw.w AS upper, coalesce(c.routes, 0)::BIGINT AS routes
FROM sw CROSS JOIN range(1, 31) b(bin)
LEFT JOIN counts c ON c.region_id = sw.region_id AND c."window" = sw."window" AND c.bin = b.bin
"""

_EVENT_DAYS = """ev AS (SELECT DISTINCT event_code, region_id, time_start, time_end FROM hazard_windows),
evd AS (
  SELECT event_code, region_id, CAST(g AS DATE) AS d
  FROM ev, unnest(generate_series(time_start, time_end, INTERVAL 1 DAY)) t(g)
  WHERE dayofweek(CAST(g AS DATE)) IN (2, 3, 4)
),"""

EVENT_TRANSPORT_SUMMARY_SQL = "WITH " + _EVENT_DAYS + CALLS_CTE + "," + SERVICE_DAYS_TEMPLATE.format(
    values="('2024-01-01')"
).replace(
    "days AS (SELECT CAST(d AS DATE) AS d FROM (VALUES ('2024-01-01')) v(d))",
    "fb AS (SELECT CAST(d AS DATE) AS d FROM (VALUES " + TYPICAL_DATES_VALUES + ") v(d)),\n"
    "days AS (SELECT d FROM evd UNION SELECT d FROM fb)",
) + """,
dcalls AS (
  SELECT w.*, sd.d FROM wcalls w JOIN service_days sd ON sd.mode = w.mode AND sd.service_id = w.service_id
), dg AS (
  SELECT region_id, "window", d, mode, route_id,
         sec - lag(sec) OVER (PARTITION BY region_id, "window", d, mode, route_id, stop_id ORDER BY sec) AS gap
  FROM dcalls
), dm AS (
  SELECT region_id, "window", d, mode, route_id, quantile_cont(gap, 0.5) AS med_sec
  FROM dg WHERE gap > 0 AND gap <= 3600 GROUP BY ALL
), per_day AS (
  SELECT region_id, "window", d, quantile_cont(med_sec, 0.5) AS day_med FROM dm GROUP BY ALL
), ag AS (
  SELECT region_id, "window", mode, route_id,
         sec - lag(sec) OVER (PARTITION BY region_id, "window", mode, route_id, stop_id ORDER BY sec) AS gap
  FROM wcalls
), rm AS (
  SELECT region_id, "window", mode, route_id, quantile_cont(gap, 0.5) AS med_sec
  FROM ag WHERE gap > 0 AND gap <= 3600 GROUP BY ALL
), all_min AS (
  SELECT region_id, "window", """ + ROUND2.format(x="quantile_cont(med_sec, 0.5) / 60.0") + """ AS m
  FROM rm GROUP BY ALL
), event_min AS (
  SELECT evd.event_code, evd.region_id, p."window", """ + ROUND2.format(x="quantile_cont(p.day_med, 0.5) / 60.0") + """ AS m
  FROM evd JOIN per_day p ON p.region_id = evd.region_id AND p.d = evd.d GROUP BY ALL
), fallback_min AS (
  SELECT region_id, "window", """ + ROUND2.format(x="quantile_cont(day_med, 0.5) / 60.0") + """ AS m
  FROM per_day WHERE d IN (SELECT d FROM fb) GROUP BY ALL
), spine AS (
  SELECT DISTINCT event_code, region_id, w."window" FROM ev CROSS JOIN (VALUES ('AM'), ('PM')) w("window")
)
SELECT s.event_code, s.region_id, s."window", 'T3_all' AS variant, 'all_services' AS date_source, a.m AS minutes
FROM spine s LEFT JOIN all_min a ON a.region_id = s.region_id AND a."window" = s."window"
UNION ALL
SELECT s.event_code, s.region_id, s."window", 'T3W_MULTI' AS variant,
       CASE WHEN e.m IS NOT NULL THEN 'event' WHEN f.m IS NOT NULL THEN 'fallback' END AS date_source,
       coalesce(e.m, f.m) AS minutes
FROM spine s
LEFT JOIN event_min e ON e.event_code = s.event_code AND e.region_id = s.region_id AND e."window" = s."window"
LEFT JOIN fallback_min f ON f.region_id = s.region_id AND f."window" = s."window"
"""

EVENT_EFFECTS_SQL = "WITH s AS (" + EVENT_TRANSPORT_SUMMARY_SQL + """),
wide AS (
  SELECT event_code, region_id, "window",
         max(CASE WHEN variant = 'T3_all' THEN minutes END) AS all_min,
         max(CASE WHEN variant = 'T3W_MULTI' THEN minutes END) AS weekday_min
  FROM s GROUP BY ALL
)
SELECT event_code, region_id, "window", all_min, weekday_min, weekday_min - all_min AS diff_min,
       CASE WHEN all_min <> 0 THEN weekday_min / all_min END AS ratio,
       (CASE WHEN all_min <> 0 THEN weekday_min / all_min END - 1) * 100 AS pct_change
FROM wide
"""

TIMETABLE_KEY_AUDIT_SQL = """
WITH keys AS (
  SELECT 'routes_pk' AS rule, concat_ws('|', coalesce(mode, ''), coalesce(route_id, '')) AS key_value,
         count(*) AS n, bool_or(mode IS NULL OR route_id IS NULL) AS has_null
  FROM transit_routes GROUP BY mode, route_id
  UNION ALL
  SELECT 'trips_pk', concat_ws('|', coalesce(mode, ''), coalesce(trip_id, '')), count(*),
         bool_or(mode IS NULL OR trip_id IS NULL) FROM transit_trips GROUP BY mode, trip_id
  UNION ALL
  SELECT 'stops_pk', concat_ws('|', coalesce(mode, ''), coalesce(stop_id, '')), count(*),
         bool_or(mode IS NULL OR stop_id IS NULL) FROM transit_stops GROUP BY mode, stop_id
  UNION ALL
  SELECT 'calendar_pk', concat_ws('|', coalesce(mode, ''), coalesce(service_id, '')), count(*),
         bool_or(mode IS NULL OR service_id IS NULL) FROM service_calendar GROUP BY mode, service_id
  UNION ALL
  SELECT 'stop_times_pk',
         concat_ws('|', coalesce(mode, ''), coalesce(trip_id, ''), coalesce(CAST(stop_sequence AS VARCHAR), '')),
         count(*), bool_or(mode IS NULL OR trip_id IS NULL OR stop_sequence IS NULL)
  FROM stop_times GROUP BY mode, trip_id, stop_sequence
), services AS (
  SELECT mode, service_id FROM service_calendar UNION SELECT mode, service_id FROM calendar_dates
), refs AS (
  SELECT 'trips_route_fk' AS rule, concat_ws('|', coalesce(t.mode, ''), coalesce(t.route_id, '')) AS key_value,
         count(*) AS n
  FROM transit_trips t WHERE NOT EXISTS (
    SELECT 1 FROM transit_routes r WHERE r.mode = t.mode AND r.route_id = t.route_id)
  GROUP BY t.mode, t.route_id
  UNION ALL
  SELECT 'trips_service_fk', concat_ws('|', coalesce(t.mode, ''), coalesce(t.service_id, '')), count(*)
  FROM transit_trips t WHERE NOT EXISTS (
    SELECT 1 FROM services s WHERE s.mode = t.mode AND s.service_id = t.service_id)
  GROUP BY t.mode, t.service_id
  UNION ALL
  SELECT 'stop_times_trip_fk', concat_ws('|', coalesce(st.mode, ''), coalesce(st.trip_id, '')), count(*)
  FROM stop_times st WHERE NOT EXISTS (
    SELECT 1 FROM transit_trips t WHERE t.mode = st.mode AND t.trip_id = st.trip_id)
  GROUP BY st.mode, st.trip_id
  UNION ALL
  SELECT 'stop_times_stop_fk', concat_ws('|', coalesce(st.mode, ''), coalesce(st.stop_id, '')), count(*)
  FROM stop_times st WHERE NOT EXISTS (
    SELECT 1 FROM transit_stops s WHERE s.mode = st.mode AND s.stop_id = st.stop_id)
  GROUP BY st.mode, st.stop_id
)
SELECT rule, key_value, n::BIGINT AS rows FROM keys WHERE has_null OR n > 1
UNION ALL
SELECT rule, key_value, n::BIGINT AS rows FROM refs
"""

_YEAR_2024_DAYS = (
    "days AS (SELECT CAST(g AS DATE) AS d FROM unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', "
    "INTERVAL 1 DAY)) t(g))"
)

YEARLY_DAILY_NETWORK_HEADWAY_SQL = "WITH dm AS (" + _daily_sql("('2024-01-01')").replace(
    "days AS (SELECT CAST(d AS DATE) AS d FROM (VALUES ('2024-01-01')) v(d))", _YEAR_2024_DAYS
) + """)
SELECT region_id, "window", d, count(*)::BIGINT AS routes, quantile_cont(med_sec, 0.5) / 60.0 AS median_min
FROM dm GROUP BY ALL
"""

EVENT_TRANSPORT_SUMMARY_FALLBACK_ONLY_SQL = "WITH s AS (" + EVENT_TRANSPORT_SUMMARY_SQL.replace(
    "CASE WHEN e.m IS NOT NULL THEN 'event' WHEN f.m IS NOT NULL THEN 'fallback' END AS date_source,\n"
    "       coalesce(e.m, f.m) AS minutes",
    "CASE WHEN f.m IS NOT NULL THEN 'fallback' END AS date_source,\n       f.m AS minutes",
) + ")\nSELECT * FROM s\n"

HEADWAY_FUNNEL_COUNTS_SQL = "WITH " + CALLS_CTE + "," + SERVICE_DAYS_TEMPLATE.format(values="('2024-11-20')") + """,
svc AS (
  SELECT count_if(mode = 'bus')::BIGINT AS bus_services, count_if(mode = 'fixed')::BIGINT AS fixed_services
  FROM service_days
), stops AS (SELECT region_id, count(*) AS n FROM stop_regions GROUP BY region_id),
dcalls AS (
  SELECT c.* FROM calls c JOIN service_days sd ON sd.mode = c.mode AND sd.service_id = c.service_id
  WHERE c.sec IS NOT NULL
), am AS (SELECT * FROM dcalls WHERE sec % 86400 >= 25200 AND sec % 86400 < 36000),
g AS (
  SELECT region_id, mode, route_id,
         sec - lag(sec) OVER (PARTITION BY region_id, mode, route_id, stop_id ORDER BY sec) AS gap
  FROM am
), kept AS (SELECT * FROM g WHERE gap > 0 AND gap <= 3600),
rm AS (SELECT region_id, mode, route_id, quantile_cont(gap, 0.5) AS med FROM kept GROUP BY ALL),
net AS (
  SELECT region_id, count(*) AS routes, """ + ROUND2.format(x="quantile_cont(med, 0.5) / 60.0") + """ AS med_min
  FROM rm GROUP BY region_id
)
SELECT a.region_id, svc.bus_services, svc.fixed_services,
       coalesce(stops.n, 0)::BIGINT AS stops_in_region,
       coalesce((SELECT count(*) FROM dcalls x WHERE x.region_id = a.region_id), 0)::BIGINT AS arrivals,
       coalesce((SELECT count(*) FROM am x WHERE x.region_id = a.region_id), 0)::BIGINT AS arrivals_in_window,
       coalesce((SELECT count(*) FROM am x WHERE x.region_id = a.region_id), 0)::BIGINT AS gap_rows,
       coalesce((SELECT count(*) FROM kept x WHERE x.region_id = a.region_id), 0)::BIGINT AS valid_gaps,
       coalesce(net.routes, 0)::BIGINT AS routes_with_median, net.med_min AS network_median_min
FROM admin_areas a CROSS JOIN svc
LEFT JOIN stops ON stops.region_id = a.region_id
LEFT JOIN net ON net.region_id = a.region_id
"""

EVENT_STAGE_COUNTS_SQL = "WITH " + _EVENT_DAYS + CALLS_CTE + "," + SERVICE_DAYS_TEMPLATE.format(
    values="('2024-01-01')"
).replace(
    "days AS (SELECT CAST(d AS DATE) AS d FROM (VALUES ('2024-01-01')) v(d))",
    "days AS (SELECT DISTINCT d FROM evd)",
) + """,
dcalls AS (
  SELECT c.*, sd.d FROM calls c JOIN service_days sd ON sd.mode = c.mode AND sd.service_id = c.service_id
  WHERE c.sec IS NOT NULL
), dw AS (
  SELECT w.*, sd.d FROM wcalls w JOIN service_days sd ON sd.mode = w.mode AND sd.service_id = w.service_id
), g AS (
  SELECT region_id, "window", d, mode, route_id,
         sec - lag(sec) OVER (PARTITION BY region_id, "window", d, mode, route_id, stop_id ORDER BY sec) AS gap
  FROM dw
), kept AS (SELECT * FROM g WHERE gap > 0 AND gap <= 3600),
rm AS (SELECT DISTINCT region_id, "window", d, mode, route_id FROM kept),
stage AS (
  SELECT ev.event_code, ev.region_id, 'stops' AS stage, NULL AS "window", NULL::DATE AS d, count(sr.stop_id) AS n
  FROM ev LEFT JOIN stop_regions sr ON sr.region_id = ev.region_id GROUP BY ALL
  UNION ALL
  SELECT evd.event_code, evd.region_id, 'service_days', NULL, NULL::DATE, count(*)
  FROM evd JOIN service_days sd ON sd.d = evd.d GROUP BY ALL
  UNION ALL
  SELECT evd.event_code, evd.region_id, 'arrivals', NULL, evd.d, count(*)
  FROM evd JOIN dcalls c ON c.region_id = evd.region_id AND c.d = evd.d GROUP BY ALL
  UNION ALL
  SELECT evd.event_code, evd.region_id, 'window_rows', w."window", evd.d, count(*)
  FROM evd JOIN dw w ON w.region_id = evd.region_id AND w.d = evd.d GROUP BY ALL
  UNION ALL
  SELECT evd.event_code, evd.region_id, 'valid_gaps', k."window", evd.d, count(*)
  FROM evd JOIN kept k ON k.region_id = evd.region_id AND k.d = evd.d GROUP BY ALL
  UNION ALL
  SELECT evd.event_code, evd.region_id, 'routes', r."window", evd.d, count(*)
  FROM evd JOIN rm r ON r.region_id = evd.region_id AND r.d = evd.d GROUP BY ALL
)
SELECT event_code, region_id, stage, "window", d, n::BIGINT AS n FROM stage WHERE n > 0
"""
