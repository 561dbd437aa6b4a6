-- Pairs of macs that were together on three or more dates.
SELECT mac_a, mac_b, days_together, times_together FROM companion_list
