-- label_analyses: reference statement of what the job returns (DuckDB, tables as views).
SELECT parm_cd, analysis_name,
       CASE lowered
         WHEN 'Dissolved total dissolved solids' THEN 'Total dissolved solids'
         WHEN 'Total kjeldahl nitrogen' THEN 'Total Kjeldahl nitrogen'
         WHEN 'Total alkalinity, total' THEN 'Total alkalinity'
         WHEN 'Temperature, water' THEN 'Water temperature'
         WHEN 'Hardness, ca, Mg' THEN 'Hardness, Ca, Mg'
         WHEN 'Total pH' THEN 'pH'
         WHEN 'Non-filterable total suspended solids' THEN 'Total suspended solids'
         WHEN 'Non-filterable volatile suspended solids' THEN 'Volatile suspended solids'
         ELSE lowered END AS label,
       CASE parm_cd WHEN 600 THEN 'TN' WHEN 630 THEN 'NO23' WHEN 625 THEN 'TKN' WHEN 665 THEN 'TP' WHEN 666 THEN 'DP'
                    WHEN 667 THEN 'PP' WHEN 530 THEN 'TSS' WHEN 610 THEN 'NH4' WHEN 99220 THEN 'Cl' END AS short
FROM (SELECT parm_cd, analysis_name,
             CASE WHEN instr(analysis_name, ' ') > 0 AND length(analysis_name) > instr(analysis_name, ' ')
                  THEN substr(analysis_name, 1, instr(analysis_name, ' '))
                       || lower(substr(analysis_name, instr(analysis_name, ' ') + 1, 1))
                       || substr(analysis_name, instr(analysis_name, ' ') + 2)
                  ELSE analysis_name END AS lowered
      FROM (SELECT parm_cd, CASE WHEN sample_fraction IS NULL OR trim(sample_fraction) = '' THEN characteristic_name ELSE sample_fraction || ' ' || characteristic_name END AS analysis_name FROM crosswalk))
