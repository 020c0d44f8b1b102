SELECT nullif(COLUMNS('(.*)'), '') AS '\1' FROM export_port
