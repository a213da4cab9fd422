SELECT make_timestamp(normalization_timestamp * 1000)::DATE AS export_date, * FROM event_archive
