-- Each record's 28 columns, with unreported figures as null.
SELECT msg_partition, msg_offset, id, zoneid, zone, GetDataDateTime AS getdatadatetime,
       powerConsumptionBreakdown['nuclear'] AS cons_nuclear,
       powerConsumptionBreakdown['geothermal'] AS cons_geothermal,
       powerConsumptionBreakdown['biomass'] AS cons_biomass,
       powerConsumptionBreakdown['coal'] AS cons_coal,
       powerConsumptionBreakdown['solar'] AS cons_solar,
       powerConsumptionBreakdown['wind'] AS cons_wind,
       powerConsumptionBreakdown['hydro'] AS cons_hydro,
       powerConsumptionBreakdown['gas'] AS cons_gas,
       powerConsumptionBreakdown['oil'] AS cons_oil,
       powerConsumptionBreakdown['unknown'] AS cons_unknown,
       powerProductionBreakdown['nuclear'] AS prod_nuclear,
       powerProductionBreakdown['geothermal'] AS prod_geothermal,
       powerProductionBreakdown['biomass'] AS prod_biomass,
       powerProductionBreakdown['coal'] AS prod_coal,
       powerProductionBreakdown['solar'] AS prod_solar,
       powerProductionBreakdown['wind'] AS prod_wind,
       powerProductionBreakdown['hydro'] AS prod_hydro,
       powerProductionBreakdown['gas'] AS prod_gas,
       powerProductionBreakdown['oil'] AS prod_oil,
       powerProductionBreakdown['unknown'] AS prod_unknown,
       powerConsumptionTotal AS consumption_total, powerProductionTotal AS production_total,
       powerImportTotal AS import_total, powerExportTotal AS export_total
FROM parsed_messages
