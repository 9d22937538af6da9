-- Each envelope with its JSON text (only when it is one JSON object) and the first failing check.
WITH b AS (
  SELECT *, CASE WHEN regexp_full_match(data, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                 THEN from_base64(data) END AS bytes
  FROM bus_messages
), t AS (
  SELECT *, try(decode(bytes)) AS text, bytes IS NULL OR try(decode(bytes)) IS NOT NULL AS utf8_valid FROM b
), r AS (
  SELECT *,
    CASE WHEN data IS NULL OR data = '' THEN 'no_data'
         WHEN bytes IS NULL THEN 'bad_base64'
         WHEN NOT utf8_valid THEN 'bad_utf8'
         WHEN NOT coalesce(CASE WHEN json_valid(text) THEN json_type(try_cast(text AS JSON)) = 'OBJECT' END, false) THEN 'bad_json'
    END AS reject_reason
  FROM t
)
SELECT message_id, timezone('UTC', publish_time) AS publish_time, "type", attributes.origin AS origin,
       attributes.schema_version AS schema_version,
       CASE WHEN reject_reason IS NULL THEN text END AS json_text, reject_reason
FROM r
