-- uses: resort_count_per_state
SELECT * FROM resort_count_per_state
