"""Analytics built on the bars and marts: dashboards, market summaries, risk and similarity."""
