-- uses: match_summary
SELECT *, (category = '')::INT + (played_at = '')::INT + (avg_duration_minutes IS NULL)::INT
          + (days_since_last_match IS NULL)::INT AS blank_cells
FROM match_summary
