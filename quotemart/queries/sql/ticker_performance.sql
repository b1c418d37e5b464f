-- uses: rolling_windows
SELECT * EXCLUDE (session_index, prev_close_price, days_since_prev_session),
       TIMESTAMPTZ '2026-06-28 12:00:00+00' AS _loaded_at
FROM rolling_windows
