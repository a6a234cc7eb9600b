-- Each stored reading with the message that it is republished as.
SELECT *, json_object(
    'id', id, 'zone', zone, 'zoneid', zoneid, 'GetDataDateTime', strftime(getdatadatetime, '%Y-%m-%d %H:%M:%S'),
    'powerConsumptionBreakdown', json_object(
        'nuclear', cons_nuclear, 'geothermal', cons_geothermal, 'biomass', cons_biomass, 'coal', cons_coal,
        'solar', cons_solar, 'wind', cons_wind, 'hydro', cons_hydro, 'gas', cons_gas, 'oil', cons_oil,
        'unknown', cons_unknown),
    'powerProductionBreakdown', json_object(
        'nuclear', prod_nuclear, 'geothermal', prod_geothermal, 'biomass', prod_biomass, 'coal', prod_coal,
        'solar', prod_solar, 'wind', prod_wind, 'hydro', prod_hydro, 'gas', prod_gas, 'oil', prod_oil,
        'unknown', prod_unknown),
    'powerConsumptionTotal', consumption_total, 'powerProductionTotal', production_total,
    'powerImportTotal', import_total, 'powerExportTotal', export_total
)::VARCHAR AS message
FROM stored_readings
