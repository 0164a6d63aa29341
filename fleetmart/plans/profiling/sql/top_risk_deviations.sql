-- The dominant signature and the fifteen that depart most from the baseline.
-- uses: pattern_failure_risk
SELECT data_year,
       if(pattern_rank = 1, 0, row_number() OVER (PARTITION BY data_year, pattern_rank = 1
                                                  ORDER BY abs(difference_pp) DESC,
                                                           pattern_rank))::INT AS deviation_rank,
       pattern_rank, null_pattern_id, total_observations, target_1_count, failure_rate_percent, baseline_percent,
       difference_pp, observation_percent
FROM pattern_failure_risk
QUALIFY deviation_rank <= 15
