-- uses: staged_companies
SELECT *, TIMESTAMPTZ '2026-06-28 12:00:00+00' AS _loaded_at FROM staged_companies
