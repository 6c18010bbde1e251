"""Statistical models fitted on bars. Only parameters and calendar-sized aggregates are collected."""
