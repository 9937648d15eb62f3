-- The fields of every distinct stored or delivered text that is a JSON object.
WITH texts AS (
    SELECT raw_json AS text FROM raw_studies UNION SELECT payload FROM study_feed
), sections AS (
    SELECT text, TRY_CAST(text AS JSON) -> '$.protocolSection' AS section
    FROM texts
    WHERE json_type(TRY_CAST(text AS JSON)) = 'OBJECT'
), modules AS (
    SELECT text, section,
        section -> '$.identificationModule' AS identity,
        section -> '$.designModule' AS design,
        section -> '$.statusModule' AS status,
        section -> '$.sponsorCollaboratorsModule.leadSponsor' AS sponsor
    FROM sections
)
SELECT text,
    identity ->> '$.nctId' AS payload_key,
    identity ->> '$.briefTitle' AS brief_title,
    identity ->> '$.officialTitle' AS official_title,
    design ->> '$.studyType' AS study_type,
    status ->> '$.overallStatus' AS overall_status,
    design ->> '$.phases[0]' AS phase,
    TRY_CAST(round(TRY_CAST(design ->> '$.enrollmentInfo.count' AS DOUBLE)) AS INTEGER)
        AS enrollment_count,
    status ->> '$.startDateStruct.date' AS start_date,
    status ->> '$.primaryCompletionDateStruct.date' AS completion_date,
    sponsor ->> '$.name' AS sponsor_name,
    sponsor ->> '$.class' AS sponsor_class,
    section ->> '$.descriptionModule.briefSummary' AS brief_summary,
    section ->> '$.conditionsModule.conditions[*]' AS conditions,
    section -> '$.armsInterventionsModule.interventions[*]' AS interventions,
    section -> '$.contactsLocationsModule.locations[*]' AS locations
FROM modules
