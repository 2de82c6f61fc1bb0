"""Validation rules restated in standard SQL, used to cross-check the jobs.

``CLEAN_VIEWS_SQL`` opens a ``WITH`` clause defining ``clean_log``,
``clean_web`` and ``clean_offers`` over the raw tables registered under
their own names (DuckDB dialect).  Job modules append their query to it.
"""

_GOOD_DATE = ("({c} IS NULL OR {c} = 'null' OR (regexp_full_match({c}, '[0-9]{{8}}') "
              "AND try_strptime({c}, '%Y%m%d') IS NOT NULL))")
_DATE = "CAST(try_strptime(NULLIF({c}, 'null'), '%Y%m%d') AS DATE)"

CLEAN_VIEWS_SQL = f"""
WITH clean_log AS (
  SELECT user_id, merchant_id, coupon_id, NULLIF(discount_raw, 'null') AS discount_raw, distance,
         {_DATE.format(c='date_received')} AS date_received,
         {_DATE.format(c='date_paid')} AS date_paid, ingested_at
  FROM coupon_log
  WHERE {_GOOD_DATE.format(c='date_received')} AND {_GOOD_DATE.format(c='date_paid')}
    AND (distance IS NULL OR distance BETWEEN 0 AND 10)
),
clean_web AS (
  SELECT user_id, merchant_id, action, NULLIF(coupon_id, 'null') AS coupon_id,
         NULLIF(discount_raw, 'null') AS discount_raw,
         {_DATE.format(c='date_received')} AS date_received,
         {_DATE.format(c='date_paid')} AS date_paid, ingested_at
  FROM web_actions
  WHERE {_GOOD_DATE.format(c='date_received')} AND {_GOOD_DATE.format(c='date_paid')}
    AND action IN (0, 1, 2)
),
clean_offers AS (
  SELECT user_id, merchant_id, coupon_id, NULLIF(discount_raw, 'null') AS discount_raw, distance,
         CAST(try_strptime(date_received, '%Y%m%d') AS DATE) AS date_received
  FROM coupon_offers
  WHERE regexp_full_match(date_received, '[0-9]{{8}}') AND try_strptime(date_received, '%Y%m%d') IS NOT NULL
    AND (distance IS NULL OR distance BETWEEN 0 AND 10)
)
"""

SOURCE_COLS_SQL = "user_id, merchant_id, coupon_id, discount_raw, distance, date_received, date_paid"
