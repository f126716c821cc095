"""Market reports: dashboard pages and price breakdowns by feature, location and time."""
