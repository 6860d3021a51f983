SELECT name, vipId, brandId, copId, classification, freq, fraction FROM scores
