SELECT name, vipId, brandId, copId, actType, "count", statDate, loadTime, classification, value FROM weighted
