"""Period, location and distribution reports on clean trips that supplement the daily report."""
