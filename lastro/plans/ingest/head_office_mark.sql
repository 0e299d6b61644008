-- The latest day logged for the head-office address load.
SELECT max(load_date) FROM dw_load_control WHERE table_name = 'dim_endereco' AND data_type = 'sede'
