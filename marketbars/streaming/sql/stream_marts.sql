FROM {{full_refresh}}
