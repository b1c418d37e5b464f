-- uses: profile_observations
SELECT *
FROM profile_observations
QUALIFY _extracted_at = max(_extracted_at) OVER (PARTITION BY ticker)
