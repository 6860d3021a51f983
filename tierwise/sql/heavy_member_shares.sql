SELECT s.name, s.vipId, s.brandId, s.copId, s.classification, s.freq / t.total AS est_share
FROM scores s JOIN totals t ON t.classification = s.classification
WHERE s.freq / t.total >= 0.01
