-- uses: all_close_approaches
SELECT * EXCLUDE (approach_pos, id, searching_date) FROM all_close_approaches WHERE approach_pos = 0
