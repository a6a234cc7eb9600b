SELECT headers.zone AS zone, id AS zoneid FROM zone_registry
