-- The named facts, without their ids, after every acceptable waiting run is loaded.
WITH loaded AS {{accepted_rows}}
SELECT * EXCLUDE (n_merged) FROM {{merged_facts}}
