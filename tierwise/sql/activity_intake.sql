SELECT name, vipId, brandId, copId, actType, "count", statDate, loadTime FROM member_activity
