-- The visits of each mac to each shop.
SELECT shop_id, mac, in_time, out_time, stay_time, n_probes, visit_no FROM visits_in_shops
