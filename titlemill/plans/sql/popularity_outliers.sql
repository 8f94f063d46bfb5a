SELECT anime_id, title, type, members, log_members, if(log_members < fence_low, 'low', 'high') AS side,
       if(side = 'low', fence_low, fence_high) AS fence
FROM fenced_titles
WHERE NOT inside
