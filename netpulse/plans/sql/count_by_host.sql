-- Telemetry records per reporting host; unparsed or host-less lines under NULL.
SELECT CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT'
            THEN coalesce(raw ->> '$.tags.agent_host', raw ->> '$.tags.router_ip') END AS host,
       count(*) AS records
FROM snmp_lines GROUP BY 1
