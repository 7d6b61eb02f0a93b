SELECT DISTINCT resort_name, state FROM resorts
