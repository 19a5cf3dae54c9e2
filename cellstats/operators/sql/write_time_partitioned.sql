-- Location records with the hourly period label of their time.
SELECT *, strftime(date_trunc('hour', date_occurrence), '%Y%m%d_%H') AS period_label FROM vlr_records
