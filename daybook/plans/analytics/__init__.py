"""Analytics reports on revenue recognized under the daily rules."""
