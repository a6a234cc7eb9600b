SELECT id, zone, getdatadatetime,
       production_total::BIGINT + import_total - export_total - consumption_total AS balance_gap,
       consumption_total - all_used AS consumption_gap, production_total - all_made AS production_gap,
       (100 * abs(balance_gap) > greatest(1000, abs(consumption_total::BIGINT)))::INT
       + (100 * abs(consumption_gap) > greatest(1000, abs(consumption_total::BIGINT)))::INT
       + (100 * abs(production_gap) > greatest(1000, abs(production_total::BIGINT)))::INT AS n_failed
FROM usable_readings WHERE n_failed > 0
