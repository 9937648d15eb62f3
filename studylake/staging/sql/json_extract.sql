SELECT id,
    document ->> '$.protocolSection.statusModule.lastUpdatePostDateStruct.date' AS last_update,
    document ->> '$.protocolSection.designModule.phases[1]' AS second_phase,
    document ->> '$.protocolSection.eligibilityModule.minimumAge' AS minimum_age,
    document ->> '$.hasResults' AS has_results
FROM (SELECT id, TRY_CAST(raw_json AS JSON) AS document FROM raw_studies)
