"""Visit tables and footfall metrics at one-minute, five-minute and daily granularity."""
