SELECT source, fetch_id, row_no, symbol, date, errors FROM {{checked_rows}} WHERE errors <> ''
